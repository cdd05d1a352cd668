SELECT n.* EXCLUDE (figure), e.figure AS figure_before, n.figure AS sql_figure, n.figure AS dashboard_figure
FROM headline_figures n
LEFT JOIN headline_figures__earlier e
    ON json_array(n.table_name, n.key_1, n.key_2, n.key_3) = json_array(e.table_name, e.key_1, e.key_2, e.key_3)
