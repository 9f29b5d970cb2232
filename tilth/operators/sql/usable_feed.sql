WITH joined AS ${joined_feed}
SELECT * FROM ${usable}
