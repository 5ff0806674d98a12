SELECT * EXCLUDE (origin, feed, sent)
FROM cleaned
WHERE origin = 'staged' AND feed = 'array'
