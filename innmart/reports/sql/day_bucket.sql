-- The label of a number of `days`; null without one.
['<1w', '1w–1m', '1–3m', '3–6m', '6m+'][1 + (days >= 7)::INT + (days >= 30)::INT + (days >= 90)::INT + (days >= 180)::INT]
