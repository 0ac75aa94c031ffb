-- uses: token_rows
SELECT post_id, token_no, token, units, kind FROM token_rows
