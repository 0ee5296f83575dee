"""Models trained on posts: classifiers, word weights, forecasts and clustering."""
