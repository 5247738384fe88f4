"""Statistical and machine learning models of asset emissions."""
