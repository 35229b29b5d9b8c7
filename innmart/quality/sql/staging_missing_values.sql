SELECT count(*) AS psa_rows,
       nullif(count(*), 0) - count(children) AS null_children,
       nullif(count(*), 0) - count(nullif(agent, 0)) AS null_agent,
       nullif(count(*), 0) - count(nullif(company, 0)) AS null_company
FROM staged_bookings
