-- needs: load_reports
SELECT * EXCLUDE (table_name) FROM load_reports WHERE table_name = 'dim_customer'
