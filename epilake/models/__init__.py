"""Country comparison and forecasting models: peer groups, expected deaths, curve fits, forecasts and nowcasts."""
