-- Tasks with owner aliases and levels shifted down by one.
SELECT *, eierkostnadssted AS ansvarlig_kostnadssted, produktomrade AS hovedansvarlig,
       beskrivelse AS oppgaver_segment_beskrivelse, oppgaveniva_1_beskrivelse AS oppgaver_segment_beskrivelse_niva_0,
       oppgaveniva_2_beskrivelse AS oppgaver_segment_beskrivelse_niva_1,
       oppgaveniva_3_beskrivelse AS oppgaver_segment_beskrivelse_niva_2,
       oppgave_beskrivelse AS oppgaver_segment_beskrivelse_niva_3, kode AS oppgaver_segment_kode,
       oppgaveniva_1 AS oppgaver_segment_kode_niva_0, oppgaveniva_2 AS oppgaver_segment_kode_niva_1,
       oppgaveniva_3 AS oppgaver_segment_kode_niva_2, oppgave AS oppgaver_segment_kode_niva_3,
       har_hierarki AS _har_hierarki
FROM dim_oppgaver
