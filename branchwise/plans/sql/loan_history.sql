-- A period is a run of snapshots whose terms equal those of the snapshot before.
WITH seen AS (
  SELECT contract, bank_date,
    {'tbranch': tbranch, 'customer': customer, 'name': name, 'segment': segment, 'category': category, 'cpgtype': cpgtype,
     'limit_ref_group': limit_ref_group, 'limit_amt': limit_amt, 'rate': rate, 'open_date': open_date, 'limit_exp': limit_exp,
     'remarks': remarks, 'acc_officer_branch': acc_officer_branch} AS t
  FROM loan_snapshots
),
steps AS (
  SELECT *, lag(t) OVER w AS p, row_number() OVER w = 1 AS is_first FROM seen WINDOW w AS (PARTITION BY contract ORDER BY bank_date)
),
starts AS (
  SELECT *, sum(CASE WHEN is_first OR t IS DISTINCT FROM p THEN 1 ELSE 0 END) OVER (PARTITION BY contract ORDER BY bank_date) AS period_no FROM steps
),
periods AS (
  SELECT contract, period_no, min(bank_date) AS valid_from, count(*) AS n_snapshots, arg_min(p, bank_date) AS p, any_value(t) AS t
  FROM starts GROUP BY ALL
)
SELECT contract, CAST(period_no AS BIGINT) AS period_no, valid_from, lead(valid_from) OVER (PARTITION BY contract ORDER BY period_no) AS valid_to, n_snapshots,
  CASE WHEN period_no = 1 THEN [] ELSE list_filter([
    CASE WHEN t.tbranch IS DISTINCT FROM p.tbranch THEN 'tbranch' END, CASE WHEN t.customer IS DISTINCT FROM p.customer THEN 'customer' END,
    CASE WHEN t.name IS DISTINCT FROM p.name THEN 'name' END, CASE WHEN t.segment IS DISTINCT FROM p.segment THEN 'segment' END,
    CASE WHEN t.category IS DISTINCT FROM p.category THEN 'category' END, CASE WHEN t.cpgtype IS DISTINCT FROM p.cpgtype THEN 'cpgtype' END,
    CASE WHEN t.limit_ref_group IS DISTINCT FROM p.limit_ref_group THEN 'limit_ref_group' END,
    CASE WHEN t.limit_amt IS DISTINCT FROM p.limit_amt THEN 'limit_amt' END, CASE WHEN t.rate IS DISTINCT FROM p.rate THEN 'rate' END,
    CASE WHEN t.open_date IS DISTINCT FROM p.open_date THEN 'open_date' END, CASE WHEN t.limit_exp IS DISTINCT FROM p.limit_exp THEN 'limit_exp' END,
    CASE WHEN t.remarks IS DISTINCT FROM p.remarks THEN 'remarks' END,
    CASE WHEN t.acc_officer_branch IS DISTINCT FROM p.acc_officer_branch THEN 'acc_officer_branch' END], lambda x: x IS NOT NULL) END AS changed,
  t.tbranch, t.customer, t.name, t.segment, t.category, t.cpgtype, t.limit_ref_group, t.limit_amt, t.rate, t.open_date, t.limit_exp, t.remarks, t.acc_officer_branch
FROM periods
