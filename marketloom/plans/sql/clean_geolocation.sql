SELECT * FROM geolocation
