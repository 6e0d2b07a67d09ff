CASE qualite_xy
    WHEN '11' THEN 'Voie sûre, numéro trouvé'
    WHEN '12' THEN 'Voie sûre, position aléatoire dans la voie'
    WHEN '21' THEN 'Voie probable, numéro trouvé'
    WHEN '22' THEN 'Voie probable, position aléatoire dans la voie'
    WHEN '33' THEN 'Voie inconnue, position aléatoire dans la commune'
END
