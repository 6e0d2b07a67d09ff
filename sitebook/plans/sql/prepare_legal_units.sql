WITH {{owners}}
SELECT siren, raison_sociale FROM owners
