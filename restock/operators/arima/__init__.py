"""Non-seasonal ARIMA arithmetic for one series, in NumPy.

These functions run inside Spark tasks (``mapInPandas``) on one series at a time;
Spark does the grouping, shuffling and parallelism. A series is at most one value
per selling day of the training window, so each call works on a few hundred numbers.

Methods follow the published literature: KPSS level-stationarity tests to choose d
(Kwiatkowski, Phillips, Schmidt and Shin, 1992), Hannan-Rissanen starting values,
conditional-sum-of-squares estimation, the stepwise order search of Hyndman and
Khandakar (2008), and exact Gaussian likelihoods by the Kalman filter.
"""
