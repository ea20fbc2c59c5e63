SELECT * FROM signup_finding WHERE finding = 'unknown_venue'
