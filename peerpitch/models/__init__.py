"""Statistical models over events and player-seasons. Training is distributed; only model parameters are collected."""
