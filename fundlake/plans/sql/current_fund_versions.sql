-- Fund-dimension rows flagged current.
SELECT * FROM fund_versions WHERE is_current
