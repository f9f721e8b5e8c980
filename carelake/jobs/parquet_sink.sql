-- The distinct facility rows after the self-reading rewrite.
SELECT DISTINCT * FROM providers
