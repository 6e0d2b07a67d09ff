SELECT {{release_codes}} FROM (SELECT COLUMNS(*)::VARCHAR FROM geolocation_prior)
