SELECT visit_year, med_run, visits, last_visit, peak - visits AS behind_peak
FROM {{yearly_workloads}}
