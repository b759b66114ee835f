-- State accounts in use or without a code, with legacy names and the item tail.
SELECT *, kode AS statsregnskapskonti_segment_kode, beskrivelse AS statsregnskapskonti_segment_beskrivelse,
       statsregnskapskonto AS statsregnskapskonti_segment_kode_niva_3,
       statsregnskapskonto_beskrivelse AS statsregnskapskonti_segment_beskrivelse_niva_3,
       post AS statsregnskapskonti_segment_kode_niva_2, post_beskrivelse AS statsregnskapskonti_segment_beskrivelse_niva_2,
       kapittel AS statsregnskapskonti_segment_kode_niva_1,
       kapittel_beskrivelse AS statsregnskapskonti_segment_beskrivelse_niva_1,
       statsregnskapskonto_totalniva AS statsregnskapskonti_segment_kode_niva_0,
       statsregnskapskonto_totalniva_beskrivelse AS statsregnskapskonti_segment_beskrivelse_niva_0,
       right(post, 2) AS statsregnskapskonti_segment_kode_post, har_hierarki AS _har_hierarki
FROM dim_statsregnskapskonti d
WHERE d.kode IS NULL
   OR EXISTS (SELECT 1 FROM mulige_kontostrenger m WHERE m.statsregnskapskonto = d.kode)
