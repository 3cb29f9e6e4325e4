(SELECT *, $item_fields FROM (SELECT *, unnest(range(item_count))::INT AS item_pos FROM $changes))
