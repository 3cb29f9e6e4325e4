(SELECT *, metadata_action || '/' || metadata_isupdate AS kind, $order_fields FROM order_changes)
