-- Public profile of every user.
SELECT id, username, email, birthdate, gender FROM users
