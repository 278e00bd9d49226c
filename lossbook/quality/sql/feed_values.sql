-- For every feed column, its value in each of the feed's lines. line_id is null if there is none.
-- uses: feed_columns, routed_lines
SELECT c.*, line_id, nullif(fields[list_position(header, column_name)], '') AS value
FROM feed_columns c LEFT JOIN routed_lines USING (feed)
