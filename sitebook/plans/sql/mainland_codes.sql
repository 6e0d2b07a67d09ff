SELECT {{release_codes}} FROM geolocation WHERE epsg = '2154'
