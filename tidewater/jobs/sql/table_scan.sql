-- Every stored inbound line, unchanged.
SELECT * FROM inbound_details
