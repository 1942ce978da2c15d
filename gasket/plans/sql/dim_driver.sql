SELECT driverid, drivername, hiredate, licenseno, restrictionno FROM drivers
