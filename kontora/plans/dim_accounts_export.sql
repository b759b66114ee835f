-- Natural accounts with legacy segment names.
SELECT *, kode AS artskonti_segment_kode, artskonto AS artskonti_segment_kode_niva_4,
       konto_tre_siffer AS artskonti_segment_kode_niva_3, budsjett_niva AS artskonti_segment_kode_niva_2_5,
       kontogruppe AS artskonti_segment_kode_niva_2, kontoklasse AS artskonti_segment_kode_niva_1,
       artskonto_totalniva AS artskonti_segment_kode_niva_0, beskrivelse AS artskonti_segment_beskrivelse,
       artskonto_beskrivelse AS artskonti_segment_beskrivelse_niva_4,
       konto_tre_siffer_beskrivelse AS artskonti_segment_beskrivelse_niva_3,
       budsjett_niva_beskrivelse AS artskonti_segment_beskrivelse_niva_2_5,
       kontogruppe_beskrivelse AS artskonti_segment_beskrivelse_niva_2,
       kontoklasse_beskrivelse AS artskonti_segment_beskrivelse_niva_1,
       artskonto_totalniva_beskrivelse AS artskonti_segment_beskrivelse_niva_0,
       CAST(0 AS INTEGER) AS er_ytelse_konto, har_hierarki AS _har_hierarki
FROM dim_artskonti
