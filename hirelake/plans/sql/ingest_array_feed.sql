SELECT * EXCLUDE (origin, feed)
FROM inserted_alone
WHERE origin = 'landed' AND feed = 'array'
