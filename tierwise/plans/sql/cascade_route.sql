SELECT patient_id, tier, lookup_acuity, n_seen FROM routed
