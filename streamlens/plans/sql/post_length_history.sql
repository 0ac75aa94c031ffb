-- uses: second_lengths
SELECT * FROM second_lengths
