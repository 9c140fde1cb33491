SELECT * FROM facility_identity
