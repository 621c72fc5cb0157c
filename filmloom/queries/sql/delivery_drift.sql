-- uses: source_measures, delivered_measures
SELECT check_name, item_name,
    coalesce(own.n, own_films) AS n_current, coalesce(own.bad, own_films) AS bad_current,
    bad_current / nullif(n_current, 0) AS share_current,
    coalesce(sent.n, sent_films) AS n_delivered, coalesce(sent.bad, sent_films) AS bad_delivered,
    bad_delivered / nullif(n_delivered, 0) AS share_delivered,
    coalesce(own.kept, false) <> coalesce(sent.kept, false) AS pruning_flips
FROM source_measures AS own FULL JOIN delivered_measures AS sent USING (check_name, item_name),
    (SELECT max(n) AS own_films FROM source_measures WHERE check_name = 'wiki_nulls'),
    (SELECT max(n) AS sent_films FROM delivered_measures WHERE check_name = 'wiki_nulls')
