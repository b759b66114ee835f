-- Natural accounts whose description differs from the year before.
WITH snap AS (
    SELECT kode, ar, beskrivelse FROM dim_artskonti WHERE kode IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kode, ar ORDER BY pk_dim_artskonti DESC) = 1
)
SELECT cur.kode, cur.ar, prev.beskrivelse AS old_text, cur.beskrivelse AS new_text
FROM snap cur JOIN snap prev ON prev.kode = cur.kode AND prev.ar = cur.ar - 1
WHERE cur.beskrivelse IS DISTINCT FROM prev.beskrivelse
