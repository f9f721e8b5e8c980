-- The facility table read back from storage, unchanged.
SELECT * FROM providers
