SELECT * FROM principals
