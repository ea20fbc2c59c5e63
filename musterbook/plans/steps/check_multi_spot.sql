SELECT * FROM signup_finding WHERE finding = 'multi_spot'
