SELECT * FROM readings SEMI JOIN completions USING (well_key)
