SELECT siret, qualite_xy AS QUALITE_XY, {{geocoding_quality}} AS geocodage_qualite FROM geolocation
