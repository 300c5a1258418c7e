SELECT *, abs(forecast - amount) AS abs_error FROM ridge_predictions WHERE fold >= 0
