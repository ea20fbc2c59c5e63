SELECT * FROM signup_finding WHERE finding = 'missing_email'
