-- The factor that leaves wind in m/s.
1
