-- uses: money_amounts
SELECT record_no, raw_text, cleaned_text, amount AS budget
FROM money_amounts
WHERE key_name = 'Budget'
