CASE qualite_qp24
    WHEN '1' THEN 'Sûr'
    WHEN '2' THEN 'Probable'
    WHEN '3' THEN 'Aléatoire ou indéterminé'
END
