-- uses: latest_completion_per_well, attribute_csv_ingest
SELECT * FROM latest_completion_per_well LEFT JOIN attribute_csv_ingest USING (well_key)
