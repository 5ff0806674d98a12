SELECT * EXCLUDE (origin, feed)
FROM inserted_alone
WHERE origin = 'staged' AND feed = 'array'
