SELECT order_id, pieces[1] AS family, pieces[2] AS kind, len(pieces)::INTEGER AS piece_count
FROM (SELECT order_id, string_split(category, '_') AS pieces FROM sales_orders)
