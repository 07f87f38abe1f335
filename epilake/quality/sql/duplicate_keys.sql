-- uses: silver_panel_days
SELECT * FROM silver_panel_days WHERE cnt > 1
