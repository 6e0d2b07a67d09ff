SELECT {{release_codes}} FROM geolocation WHERE plg_code_commune LIKE '78%'
