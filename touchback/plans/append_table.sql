SELECT * FROM members UNION ALL SELECT * FROM members
