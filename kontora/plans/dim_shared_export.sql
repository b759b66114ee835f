-- Shared segment with legacy segment names.
SELECT *, felles_beskrivelse AS felles_segment_beskrivelse, felles AS felles_segment_kode, har_hierarki AS _har_hierarki
FROM dim_felles
