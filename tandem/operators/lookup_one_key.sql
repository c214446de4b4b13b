SELECT key, result FROM snapshot WHERE key = 'veh-00000042:dp-0000001'
