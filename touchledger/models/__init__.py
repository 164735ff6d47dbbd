"""Statistical and ML models: sketches, Markov chains, clustering, prediction and forecasting."""
