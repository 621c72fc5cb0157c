-- uses: money_amounts
SELECT record_no, raw_text, amount_text, amount AS box_office
FROM money_amounts
WHERE key_name = 'Box office'
