SELECT {{release_codes}} FROM establishments LEFT JOIN geolocation USING (siret)
