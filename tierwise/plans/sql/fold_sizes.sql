SELECT k.fold, triage_acuity, count(*) FILTER (f.fold <> k.fold) AS n_train,
       count(*) FILTER (f.fold = k.fold) AS n_valid
FROM fold_numbers k, folded f GROUP BY 1, 2
