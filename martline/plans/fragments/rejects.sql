(SELECT *, $order_fields FROM (SELECT *, raw_row AS raw_data FROM rejected_records))
