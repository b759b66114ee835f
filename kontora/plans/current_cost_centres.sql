-- Latest version of every cost centre.
SELECT kostnadssted, pk_dim_kostnadssteder, ar, kostnadssted_beskrivelse, er_aktiv, er_siste_gyldige
FROM dim_kostnadssteder
QUALIFY row_number() OVER (PARTITION BY kostnadssted ORDER BY ar DESC, pk_dim_kostnadssteder DESC) = 1
