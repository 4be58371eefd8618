SELECT nullif(COLUMNS(*), 'NA') FROM well_attributes
