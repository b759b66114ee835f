-- Products with legacy segment names, descriptions before codes.
SELECT *, beskrivelse AS produkter_segment_beskrivelse, produkt_beskrivelse AS produkter_segment_beskrivelse_niva_4,
       produktgruppe_beskrivelse AS produkter_segment_beskrivelse_niva_3,
       produktkategori_beskrivelse AS produkter_segment_beskrivelse_niva_2,
       produkttype_beskrivelse AS produkter_segment_beskrivelse_niva_1,
       produkt_totalniva_beskrivelse AS produkter_segment_beskrivelse_niva_0,
       kode AS produkter_segment_kode, produkt AS produkter_segment_kode_niva_4,
       produktgruppe AS produkter_segment_kode_niva_3, produktkategori AS produkter_segment_kode_niva_2,
       produkttype AS produkter_segment_kode_niva_1, produkt_totalniva AS produkter_segment_kode_niva_0,
       har_hierarki AS _har_hierarki
FROM dim_produkter
