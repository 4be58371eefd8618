-- uses: checked_requests
SELECT * EXCLUDE (numbers) FROM checked_requests WHERE reject_reason IS NOT NULL
