-- Cost centres with legacy segment names for levels 0 to 5.
SELECT *, kostnadssted AS kostnadssteder_segment_kode, kostnadssted_beskrivelse AS kostnadssteder_segment_beskrivelse,
       kostnadssted_totalniva AS kostnadssteder_segment_kode_niva_0,
       kostnadssted_totalniva_beskrivelse AS kostnadssteder_segment_beskrivelse_niva_0,
       kostnadsstedsniva_1 AS kostnadssteder_segment_kode_niva_1,
       kostnadsstedsniva_1_beskrivelse AS kostnadssteder_segment_beskrivelse_niva_1,
       kostnadsstedsniva_2 AS kostnadssteder_segment_kode_niva_2,
       kostnadsstedsniva_2_beskrivelse AS kostnadssteder_segment_beskrivelse_niva_2,
       kostnadsstedsniva_3 AS kostnadssteder_segment_kode_niva_3,
       kostnadsstedsniva_3_beskrivelse AS kostnadssteder_segment_beskrivelse_niva_3,
       kostnadsstedsniva_4 AS kostnadssteder_segment_kode_niva_4,
       kostnadsstedsniva_4_beskrivelse AS kostnadssteder_segment_beskrivelse_niva_4,
       kostnadsstedsniva_5 AS kostnadssteder_segment_kode_niva_5,
       kostnadsstedsniva_5_beskrivelse AS kostnadssteder_segment_beskrivelse_niva_5,
       har_hierarki AS _har_hierarki
FROM dim_kostnadssteder
