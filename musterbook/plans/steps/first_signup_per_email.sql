SELECT * EXCLUDE (signups) FROM contact
