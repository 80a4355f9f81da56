from dealboard.cli import main

main()
