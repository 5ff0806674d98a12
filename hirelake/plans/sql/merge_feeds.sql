SELECT * EXCLUDE (origin) FROM first_loaded WHERE origin = 'staged'
