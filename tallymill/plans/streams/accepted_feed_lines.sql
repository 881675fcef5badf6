SELECT * FROM {{parsed_feed_lines}} WHERE sales > 0
