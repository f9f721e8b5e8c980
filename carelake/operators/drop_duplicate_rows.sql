-- One copy of each distinct inspection citation row.
SELECT DISTINCT * FROM health_citations
