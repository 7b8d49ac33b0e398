-- The store master without trailing spaces.
SELECT rtrim(COLUMNS(*), ' ') FROM stores
