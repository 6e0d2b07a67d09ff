SELECT * EXCLUDE (dateDebut) FROM establishments
